"""End-to-end jobs. Each takes a SparkSession and a shop data directory and returns a DataFrame.

Jobs that persist data also take `output_dir`, the root directory of a `Warehouse`. If it is
omitted, they write to temporary storage that lasts for the lifetime of the application.
"""

from datetime import date

# End of the last closed accounting period, used as the default reference date for all jobs.
AS_OF = date(2025, 12, 31)

"""The command line for corpus jobs: `python -m tillscope.llm JOB DATA_DIR [options]`."""

from tillscope.cli import main
from tillscope.llm import jobs
from tillscope.plans.catalog import discover_jobs

main(commands=discover_jobs(jobs))

"""Statistical models of customer behaviour, fitted by Spark over all customers."""

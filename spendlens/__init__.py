"""spendlens: contract-spending analytics on Spark.

Load NAICS and PSC transaction downloads (Parquet, CSV or XLSX), combine and
clean them, and report which agencies spend the most, on which industry and
product codes, how much goes to small businesses and set-asides, which
contractors and subcontractors win the work, and which buying methods each
agency prefers. Every step is a DataFrame function that runs on Spark.
"""

__all__ = ["jobs"]

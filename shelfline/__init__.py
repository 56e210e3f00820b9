"""Product catalog ingestion, cleaning, warehousing and price reporting on Apache Spark."""

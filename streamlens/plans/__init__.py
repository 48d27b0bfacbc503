"""End-to-end jobs. Each public function takes ``(spark, folder)``, where
``folder`` holds the stored tables, and returns a DataFrame."""

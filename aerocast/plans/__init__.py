"""End-to-end jobs.  Each takes a SparkSession and the folder of landed tables.

Each returns a DataFrame; nothing is collected to the driver.  Parameters
such as the run day have defaults matching the landed data's period.
"""

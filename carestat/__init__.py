"""carestat: period-over-period reporting on outpatient service records with PySpark.

Reads yearly treatment fact tables, keeps the rows that count in reports,
computes exact distinct-patient counts and service volumes by year, category
and quarter, stores them as Parquet marts and turns them into dashboard
grids, chart series and year-over-year comparison tables.
"""

__version__ = "0.1.0"

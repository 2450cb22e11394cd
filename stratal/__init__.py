"""stratal: layered batch refinement and reporting on Apache Spark.

Folders of CSV and JSON files are landed into a raw layer, copied to bronze,
conformed into silver (text values, missing-value labels, lower-case names,
deterministic key deduplication, audit stamp) and joined into a denormalised
gold table.  Reports, statistics and data-quality audits read those layers.
Every operator is a DataFrame function; the motor-racing tables under
``stratal.plans.racing`` are one configuration of them.
"""

__version__ = "0.1.0"

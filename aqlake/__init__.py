"""aqlake: hourly air-quality analytics on Apache Spark.

Raw sensor readings and API response pages are landed in bronze, cleaned into
silver (typed, unit-converted, validated, deduplicated, with rejects kept in
quarantine), audited, and published as gold marts. Every operator is a plain
DataFrame -> DataFrame function; writers go through :mod:`aqlake.sources.storage`.
"""

LOCAL_TZ = "Europe/Warsaw"
POLLUTANTS = ["pm25", "pm10", "no2", "o3", "so2"]

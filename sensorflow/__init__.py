"""Spark-native cleaning, reporting and streaming of weather-station observations.

The package is organised by role:

* ``functions`` - Column expressions (number, time and coordinate parsing, JSON codecs,
  label normalisation, CSV field counting).
* ``operators`` - ``DataFrame -> DataFrame`` transformations: cleaning, reports, outlier
  detection, data-quality checks and message handling.
* ``sources`` - readers and writers: observation tables, CSV export files, message topics.
* ``streaming`` - Structured Streaming jobs over the message topic.
* ``plans`` - end-to-end jobs that take a session and a data folder and return a DataFrame.
"""

from sensorflow.layout import DEFAULT_LAYOUT, Layout

__all__ = ["DEFAULT_LAYOUT", "Layout"]

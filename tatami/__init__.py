"""tatami: a Spark-native training-log analytics library.

A wide, hand-kept attendance log is cleaned, unpivoted, resolved against
catalogs, checked and loaded as fact tables; the facts are modelled into
long-format metric marts; reports slice the marts into headline figures,
leader lists, rankings and monthly series. Every step is a function from
DataFrames to a DataFrame built from Spark built-ins, so the same code runs
over one member's sheet or the logs of millions of members.
"""

__version__ = "0.1.0"

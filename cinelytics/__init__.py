"""cinelytics: audience-behaviour analytics and recommendations on Apache Spark.

The package turns watch, click, rating and search events of a video-streaming
service into scored user-title interactions, user profiles, popularity
rankings, genre trends, an implicit-feedback ALS model and served
recommendation lists.  Every operator is a function from DataFrames to
DataFrames built from Spark SQL expressions, so Catalyst plans, prunes and
distributes the work.
"""

__version__ = "0.1.0"

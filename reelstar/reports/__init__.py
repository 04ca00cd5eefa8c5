"""Business reports over the star schema.

Every report takes a SparkSession and a location. The location is either a lake built by a full
refresh or a directory of source tables, in which case the report derives its inputs on the fly.
"""

"""paddock: motor-racing analytics on Apache Spark.

Ingests raw race exports, profiles and cleans them, checks keys and types,
loads typed source tables, builds a star-schema warehouse and answers
questions about drivers, teams, circuits, laps and pit stops. Every stage is a
function from DataFrames to DataFrames; ``paddock.jobs`` lists the runnable
jobs, each taking a session and a data folder.
"""

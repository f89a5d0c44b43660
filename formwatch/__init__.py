"""formwatch: find and model performance decline in entity histories on Spark.

The library turns wide match records and dated skill snapshots into one row per
participant per event, attaches the skills in force on the day with an as-of
join, scores each row, derives trailing-form features and decline labels, and
trains and evaluates classifiers with MLlib. Every step is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"

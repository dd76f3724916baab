"""trialflow: a Spark-native loader and reporting engine for study-registry data.

Raw study records (nested JSON page files, search-API responses, or a typed change
feed) are validated, flattened and normalised into six related tables (trials,
sponsors, conditions, locations, trial_sponsors, trial_conditions).  Dashboard
reports, data-quality checks and review listings are computed from those tables
with DataFrame operations only, so every stage partitions across a cluster.
"""

__version__ = "0.1.0"

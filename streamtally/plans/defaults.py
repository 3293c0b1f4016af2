"""Default parameter values for the queries."""

TOPIC = "test"
GROUP = "test"
DUMPED_PARTITIONS = (1,)

# The word-count consumer group whose past runs are audited.
AUDITED_GROUP = "counter"

# 2024-03-04 23:30:00 UTC.
START_MS = 1_709_595_000_000

# 15 minutes after START_MS, when the first run of the rejoining group stops.
STOP_MS = 1_709_595_900_000

# Batch intervals for the basic word-count jobs and for the resumable job.
COUNT_INTERVAL_S = 6
RESUMABLE_INTERVAL_S = 5

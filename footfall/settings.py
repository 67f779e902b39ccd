"""Default parameters of the visit counting service."""

# Tumbling window length in seconds.
WINDOW_SECONDS = 60.0

# How long a window is kept after it ends before its count is published.
WINDOW_EXPIRY_SECONDS = 10.0

# Number of key buckets visits are regrouped into.
KEY_BUCKETS = 4

# Event times accepted by the decoders: years 2000 up to (not including) 2100,
# in epoch seconds. Anything else (milliseconds sent as seconds, garbage) would
# move the query-wide watermark and close every window.
MIN_EVENT_SECONDS = 946684800.0
MAX_EVENT_SECONDS = 4102444800.0

# Candidate expiry settings compared by the expiry sensitivity report.
EXPIRY_CANDIDATES = (0.0, 10.0, 30.0, 60.0, 300.0)

# Time zone of the text report.
REPORT_TIME_ZONE = "UTC"

# State partitions of a replay that takes the topic in many small steps.
REPLAY_STATE_PARTITIONS = 4

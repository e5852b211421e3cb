from hypothesis import settings

# Disable the deadline because the first example includes import time. Keep runs deterministic
# and independent of earlier runs.
settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")

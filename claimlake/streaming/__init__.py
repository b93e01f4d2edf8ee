"""Structured Streaming jobs that update tables incrementally as files arrive.

Claims can arrive arbitrarily late, so no job uses a watermark or drops late data. Each job is returned as an
unstarted ``StreamJob``. A job stores its checkpoint under its target location, so a checkpoint cannot be paired
with another job's table, and resumes from that checkpoint on restart.
"""

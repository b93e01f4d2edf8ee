"""Batch jobs that write to a lake: the end-to-end pipeline from archives to tested marts, and fact table maintenance."""

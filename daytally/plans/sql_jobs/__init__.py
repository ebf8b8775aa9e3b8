"""Runs of the ad-hoc SQL job and its housekeeping tasks."""

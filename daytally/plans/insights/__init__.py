"""Runs of the buyer and referral analyses, estimates and models."""

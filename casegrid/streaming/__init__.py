"""Structured Streaming jobs: keep the current complaints table, change
counts and step counts up to date as the feed and the step log grow, and
answer reply requests as they arrive. Every job records its progress in a
checkpoint folder, so a stopped job resumes where it left off."""

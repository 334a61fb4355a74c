"""End-to-end jobs over a warehouse folder, one function per job.

Every job takes the session and the warehouse root, reads the tables it needs,
writes what it must keep (new table versions, quarantined rejects, exported
files) under the run's output folder, and returns its result as a DataFrame.
"""

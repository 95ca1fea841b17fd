"""Ready-made queries over a wiki that is kept as a folder of tables (see ``linkloom.Wiki``).

Each takes the session and that folder and returns a DataFrame. A query that stands for a job runs
the job, with its outputs in the scratch area of the shared folder, and returns what it wrote.
"""

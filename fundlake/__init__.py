"""fundlake: company fundamentals on Spark.

Loads landed quarterly statements and company profiles into append-only
histories, scores financial strength with an Altman-style Z-score, and audits
landings and histories. See ``fundlake.plans`` for the jobs, ``fundlake.operators``
for the DataFrame operators they are built from, ``fundlake.sources`` for
readers and table stores, and ``fundlake.streaming`` for the streaming loads.
"""

"""ratewise: recommendation analytics as Spark DataFrame jobs.

Turns job-site action logs and explicit movie ratings into rating matrices,
fits truncated-SVD, biased matrix-factorization and factorization-machine
models, measures their error and ranks unseen items for every user.

Subpackages:
    functions  column expressions (implicit scores, seeded hashes, vector maths)
    sources    table loading, delimited text parsing and writing, output folders
    operators  relational building blocks (ranking, sampling, matrices, metrics)
    models     SVD, biased MF and FM models kept as factor tables
    plans      end-to-end jobs that read the tables and write their results
    streaming  Structured Streaming jobs over the action log and ratings
"""

__version__ = "0.1.0"

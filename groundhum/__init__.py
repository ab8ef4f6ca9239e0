"""Seismic background-noise monitoring on Spark.

``sources`` reads and writes the tables and stores, ``functions`` holds column
functions, ``operators`` the DataFrame operators and per channel-day kernels,
``plans`` the jobs (each a function of a session and a folder of input
tables), and ``streaming`` the restartable streams over arriving records.
"""

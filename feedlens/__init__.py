"""feedlens: customer-feedback analytics on Spark DataFrames.

Two families of jobs share one package:

* rating analytics over a star schema (ratings -> movies, ratings -> users ->
  occupations): means and counts by title, movie, genre, gender, age band,
  occupation and time, data-quality profiles, loaders for raw rating files,
  streaming aggregates and models;
* labelled review-text analytics: cleaning, tokenising, stopword removal,
  word and label counts, top words per category, duplicates and models.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own expressions, so Catalyst prunes columns, pushes filters into the scans and
plans partial aggregation; the `jobs` package wraps them into runnable jobs that
take a session and a folder of Parquet tables.
"""

__version__ = "0.1.0"

"""End-to-end jobs, each a function of ``(spark, folder)`` returning a
DataFrame, where ``folder`` holds the input tables as ``{name}.parquet``.

* ``spend``     – card spend cube (stored, sliced), pivots, yearly totals, top
  vendors, date parsing and formatting reports, weekday test.
* ``vendors``   – vendor master, vendors that share customers.
* ``customers`` – retention cohorts, spending segments, unusual purchases.
* ``loads``     – card ingest with quarantine; incremental append by load day.
* ``products``  – product count cubes, batch comparison, price formula error,
  tuned elastic-net price regression.
* ``churn``     – account validation and train/test tables, features,
  statistics and tests, tuned decision tree and its leaf rules.
* ``documents`` – tokens, words, hashed term counts, TF-IDF, duplicate texts,
  keyed samples, word vectors, text classifiers and their comparison.
* ``points``    – LIBSVM parsing with quarantine, split, per-feature tests,
  linear SVM.
* ``staff``     – employees, test scores and heights: coercion, joins,
  duplicates, integrity checks, surrogate keys.
* ``places``    – keyed updates of locations as snapshots; weather deletes
  and a Fahrenheit view.
"""

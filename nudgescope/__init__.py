"""Spark-native review engine for manipulative shop wording.

The package finds urgency, scarcity, social-proof and similar pressure
wording in large tables of stored web pages and submitted texts.  It
harmonises labelled exports into training corpora, fits TF-IDF classifiers
with Spark ML, suppresses common false positives with phrase rules and ranks
what is left on each page for human review.

Layout:

* ``functions``  column expressions: white-space cleaning, HTML to text,
  phrase rules.
* ``sources``    readers for the labelled exports and the page store.
* ``operators``  DataFrame-to-DataFrame building blocks (dedup, snippets,
  sampling, metrics, profiles, scoring).
* ``models``     TF-IDF features, the five classifiers and model storage.
* ``plans``      end-to-end jobs over a folder of tables.
* ``streaming``  the page scan as a Structured Streaming job.
"""

__all__ = ["functions", "sources", "operators", "models", "plans", "streaming"]

"""tagspark: user-profile tagging and audience selection on Spark DataFrames.

The package turns a shop's raw tables (members, orders, order lines, click logs)
and a tag catalog into one tag list per user, and answers audience questions
over those lists.  Everything is expressed with DataFrames and built-in Spark
functions so that Catalyst plans the work and it scales with the cluster.

Sub-packages:

* ``sources``   - readers for the raw tables, the catalog and its source specs.
* ``functions`` - column expressions (dates, tag strings, URLs, score bands).
* ``operators`` - reusable DataFrame operators: tag joins, metrics, profile
  set operations, keyed-store writes and MLlib fits.
* ``plans``     - the tag models and end-to-end jobs built from the operators.
* ``streaming`` - the incremental tag index fed by profile changes.
"""

__version__ = "0.1.0"

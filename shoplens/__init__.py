"""shoplens: online-shop clickstream analytics on Spark.

The library turns an event log of view, cart and purchase events into
exploratory reports, user / product / user-product feature tables kept in
versioned stores, purchase labels and a purchase-propensity model. Every step
is a lazy DataFrame plan; I/O sits at the edges (``shoplens.sources``) and the
``shoplens.jobs`` modules wire plans to tables stored in a folder.
"""

__version__ = "0.1.0"

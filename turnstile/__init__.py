"""turnstile: a PySpark warehouse for ticket-marketplace data.

It stages raw marketplace sources, enriches sales into a star-schema fact,
rolls up users, builds revenue marts and customer segments, keeps type-2 user
history, ingests landed CSV sales files as a stream and runs data-quality
checks. Every step is a DataFrame function, so Catalyst plans and Spark runs it.
"""

__version__ = "0.1.0"

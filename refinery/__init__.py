"""refinery: layered sales-extract refinement on Spark.

Raw CSV extracts are loaded as text, typed and keyed into a store layer, published as a product
dimension and an order-line fact, and reported on.  Everything runs as Spark DataFrame jobs.
"""

__version__ = "0.1.0"

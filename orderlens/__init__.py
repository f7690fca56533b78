"""orderlens: order-book analytics for a wholesale business, built on Spark DataFrames.

The library reads the raw order tables with declared schemas, normalises them into a
model (distinct rows, trimmed keys, exact decimal amounts) and answers the sales,
logistics, staff and customer analyses as lazy DataFrame plans.
"""

from orderlens.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]

"""Column expressions shared by the analyses; all built-in Spark functions, no UDFs."""

from orderlens.functions.numeric import growth_percentage, rounded_mean, rounded_ratio

__all__ = ["rounded_ratio", "rounded_mean", "growth_percentage"
           ]

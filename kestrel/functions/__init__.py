"""Column expressions: UTC calendar parts and unit-price bands."""

from kestrel.functions.price_band import price_band, price_band_pandas, price_band_udf
from kestrel.functions.time import utc_date, utc_hour

__all__ = ["price_band", "price_band_pandas", "price_band_udf", "utc_date", "utc_hour"]

"""pyspark.ml regression stages and the least-squares helpers behind them."""

"""Order, payment and catalogue analytics for a custom-engraving shop, on Spark DataFrames."""

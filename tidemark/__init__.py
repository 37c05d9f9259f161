"""tidemark: Spark jobs for market and economic data.

Decodes landed feeds of symbols, company details, daily bars, Treasury yields, series
observations and financial statements into typed, keyed Parquet tables; reshapes yield
curves between long and wide form; merges batches by key; checks and cleans the
tables; and answers company, industry, price-history and yield-curve queries.
"""

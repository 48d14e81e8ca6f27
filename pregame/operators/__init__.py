"""DataFrame transformations.

Functions that take `games` expect the flat schema of `pregame.sources.tables.flatten_games`, where `seq`
is unique and gives the ingestion order.
"""

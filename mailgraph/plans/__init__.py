"""Queries and jobs: each takes (spark, folder of tables) and composes sources and operators."""

"""Reusable DataFrame operators: dating, daily and monthly aggregates, money
flows through the spend graph, ranking, price series, sketches and models."""

"""Scalar Column expressions: text cleaning, number and date parsing, tickers."""

"""Reusable DataFrame operators: shape, as-of, bars, resampling, studies, quality."""

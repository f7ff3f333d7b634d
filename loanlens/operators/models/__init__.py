"""Scoring and segmentation models.

Features are coarsely binned on purpose. Rows with identical features are aggregated into weighted cells in one pass,
and MLlib trains on those cells, whose count does not grow with the portfolio.
"""

"""Hypothesis tests and regression analysis of listing prices."""

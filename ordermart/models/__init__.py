"""Predictive models for issues found by monitoring: late deliveries, order load, missing categories.

Each job returns its predictions alongside held-out actual values.
"""

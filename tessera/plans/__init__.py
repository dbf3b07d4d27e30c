"""Warehouse jobs: silver cleansing, gold modelling, checks, reports, refresh."""

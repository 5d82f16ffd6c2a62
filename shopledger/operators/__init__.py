"""Analyses over invoice lines: cleaning, profiles, customers, products,
time, geography, insights, approximate figures and reports."""

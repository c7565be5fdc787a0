"""The daily exchange-rate report, built from each day's feed responses."""

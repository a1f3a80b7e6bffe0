"""Sinks: compute what to write as a DataFrame, then write it with a thin writer."""

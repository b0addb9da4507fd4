"""Individual steps of the five jobs, exposed as standalone queries for debugging results.

Each query applies the same rule or operator as its job to the full extract.
"""

"""DataFrame transformations on long-format data keyed by ``amfi_code``.

To avoid skew from hot keys, raw rows are only filtered, joined or reduced with map-side partial
aggregation. Window functions and array aggregates are applied afterwards, to groups with at most
one row per calendar day or dimension member.
"""

"""Brand surveys: reshaping very wide responses using a mapping sheet, then scoring and modelling."""

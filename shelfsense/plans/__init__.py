"""Run plans: the harmonization pipeline and the queries built on its stages."""

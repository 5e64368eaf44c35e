"""Plans: the layer stages, the transform-load pipeline and the reports built on them."""

"""DataFrame transformations. Checks return their failures, so an empty result means a pass."""

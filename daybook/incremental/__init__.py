"""Update stored tables incrementally instead of rebuilding them."""

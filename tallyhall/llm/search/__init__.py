"""Inner-product nearest neighbour search: approximate (`hnsw`) and exact (`exact`), both using tiles from `blocks`."""

"""Sharding by minimax contiguous partitioning: `cuts` computes the capacity and boundaries, and `shards` applies them."""

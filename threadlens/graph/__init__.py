"""Graph algorithms as joins and aggregations over tables of (source, target) edges."""

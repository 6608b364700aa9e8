"""Graph algorithms on the network of completed transfers between accounts."""

"""Small neural networks for images, trained in parallel across partitions with model averaging."""

{{model_sizes}}

"""Order admission, status tracking, history and the pipeline that connects orders to inventory."""

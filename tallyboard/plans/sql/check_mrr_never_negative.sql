SELECT subscription_id, mrr_amount FROM fct_subscriptions WHERE mrr_amount < 0

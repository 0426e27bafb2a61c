SELECT *, strftime(epoch_ms(tsserver), '%Y%m%d')::INTEGER AS event_date FROM event_log

from quartermill.cli import main

main()

from tillmark.cli import main

main()
